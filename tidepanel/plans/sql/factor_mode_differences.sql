-- uses: liquidity_factors_as_coded, liquidity_factors
WITH judged AS (
    SELECT yearmon,
           CASE WHEN c.stock_id IS NULL THEN 'as_coded'
                WHEN a.stock_id IS NULL THEN 'corrected'
                WHEN isinf(a.turn) THEN 'infinite'
                WHEN abs(a.turn - c.turn) <= 1e-12 * greatest(abs(a.turn), abs(c.turn)) THEN 'same'
                ELSE 'other'
           END AS kind
    FROM (SELECT DISTINCT stock_id, yearmon, turn FROM liquidity_factors_as_coded) a
    FULL JOIN liquidity_factors c USING (stock_id, yearmon)
)
SELECT yearmon,
       count(*) FILTER (kind = 'as_coded') AS as_coded_only,
       count(*) FILTER (kind = 'corrected') AS corrected_only,
       count(*) FILTER (kind IN ('infinite', 'same', 'other')) AS in_both,
       count(*) FILTER (kind = 'infinite') AS turn_infinite,
       count(*) FILTER (kind = 'same') AS turn_same,
       count(*) FILTER (kind = 'other') AS turn_other
FROM judged
GROUP BY yearmon
