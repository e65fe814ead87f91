-- uses: liquidity_factors
SELECT * FROM liquidity_factors
