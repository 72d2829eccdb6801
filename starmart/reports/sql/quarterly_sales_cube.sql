SELECT year_number, quarter_number, channel, payment_method, priority,
       count(*) AS order_count,
       count(*) - count(ship_date_id) AS unshipped,
       sum(sale_price) AS total_revenue,
       sum(discount_amount) AS total_discount
FROM (
    SELECT year_number, quarter_number, ship_date_id, sale_price, discount_amount,
           lower(rtrim(COLUMNS(['channel', 'payment_method', 'priority']), ' '))
    FROM (${dated_facts})
)
GROUP BY year_number, quarter_number, CUBE (channel, payment_method, priority)
