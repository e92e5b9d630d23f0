-- uses: metered_valued
SELECT * EXCLUDE (measure, meter_key, point, increment, day_scaling) FROM metered_valued WHERE measure = 'power'
