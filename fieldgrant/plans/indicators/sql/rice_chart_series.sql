WITH $rice_programs
SELECT unnest(['investment', 'saving', 'coverage_pct', 'paid_price', 'market_price']) AS series,
    program, unnest([investment::DOUBLE, saving, coverage_pct, paid_price, market_price]) AS value
FROM rice_programs
