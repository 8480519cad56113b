-- New lines for physical products, entered since the cut-over.
SELECT *
FROM goods
WHERE date_added > TIMESTAMP '2017-03-26 00:00:00'
    AND fulfilment_status = 'New order' AND NOT is_pseudo AND is_digital = 'no'
