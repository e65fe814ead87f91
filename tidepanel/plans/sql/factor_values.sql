-- uses: liquidity_factors
SELECT stock_id, yearmon,
       unnest(['dolvol', 'turn', 'zero', 'std_dolvol', 'std_turn']) AS factor,
       unnest([dolvol, turn, zero, std_dolvol, std_turn]) AS value
FROM liquidity_factors
