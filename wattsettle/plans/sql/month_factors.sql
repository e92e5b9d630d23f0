-- Widened so that products with them stay exact.
SELECT month, energy_factor::DECIMAL(38,8) AS fe, power_factor::DECIMAL(38,8) AS fp FROM month_terms
