-- uses: panel_factors
SELECT *
FROM panel_factors
WHERE dolvol <> 0 OR turn <> 0 OR zero <> 0 OR std_dolvol <> 0 OR std_turn <> 0
