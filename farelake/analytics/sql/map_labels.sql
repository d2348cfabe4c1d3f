WITH english AS (SELECT * FROM code_labels WHERE locale = 'en')
SELECT
    trip_id,
    (SELECT label_text FROM english WHERE code_set = 'payment_type' AND code = payment_type)
        AS payment_type_label,
    (SELECT label_text FROM english WHERE code_set = 'ratecode_id' AND code = ratecode_id)
        AS ratecode_label,
    (SELECT label_text FROM english WHERE code_set = 'vendor_id' AND code = vendor_id)
        AS vendor_label
FROM stored_trips
