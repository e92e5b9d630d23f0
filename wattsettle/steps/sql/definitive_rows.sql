SELECT * FROM billing_v2 WHERE lower(rtrim(price_version, ' ')) = 'itd'
