SELECT month, decree, due_date, payment_date,
    if(payment_date < due_date, 0, payment_date - due_date)::INT AS interest_days,
    daily_rate::DECIMAL(38,8) * interest_days AS factor
FROM month_terms
