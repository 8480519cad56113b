SELECT
    order_id, transaction_id, date_added, email, payment_method,
    concat(billing_forenames, ' ', billing_surname) AS billing_fullname,
    billing_forenames, billing_surname, billing_address_1, billing_address_2, billing_address_3,
    billing_city, billing_county, billing_postcode, billing_country,
    b.country_name AS billing_country_name, billing_phone,
    concat(delivery_forenames, ' ', delivery_surname) AS delivery_fullname,
    delivery_forenames, delivery_surname, delivery_address_1, delivery_address_2,
    delivery_address_3, delivery_city, delivery_county, delivery_postcode, delivery_country,
    d.country_name AS delivery_country_name, delivery_phone
FROM order_contacts
LEFT JOIN countries b ON b.country_code = billing_country
LEFT JOIN countries d ON d.country_code = delivery_country
