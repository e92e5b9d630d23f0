SELECT header_id, month, energy_factor, power_factor FROM billing_headers LEFT JOIN month_terms USING (month)
