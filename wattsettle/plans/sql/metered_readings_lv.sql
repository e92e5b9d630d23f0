-- uses: metered_energy_lv
SELECT DISTINCT * EXCLUDE (share, consumption_kwh) FROM metered_energy_lv
