SELECT DISTINCT * FROM billing_v3_dictionary
