-- uses: metered_valued
SELECT * EXCLUDE (measure) FROM metered_valued WHERE measure = 'energy'
