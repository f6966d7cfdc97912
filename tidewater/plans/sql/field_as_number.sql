-- Quantity as an integer and price as a double where the text is a number.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", event_time FROM order_records WHERE topic = 'input-orders'
), flagged AS (
  SELECT *, coalesce(CASE WHEN json_valid("value") THEN json_type("value") = 'OBJECT' END, false) AS is_object FROM rec
), parsed AS (
  SELECT topic, "partition", "offset", event_time,
    CASE WHEN NOT is_object THEN NULL WHEN json_type("value", '$.order_id') = 'DOUBLE' THEN CAST(json_extract("value", '$.order_id')::DOUBLE AS VARCHAR) ELSE json_extract_string("value", '$.order_id') END AS order_id,
    CASE WHEN NOT is_object THEN NULL WHEN json_type("value", '$.customer_id') = 'DOUBLE' THEN CAST(json_extract("value", '$.customer_id')::DOUBLE AS VARCHAR) ELSE json_extract_string("value", '$.customer_id') END AS customer_id,
    CASE WHEN NOT is_object THEN NULL WHEN json_type("value", '$.product_id') = 'DOUBLE' THEN CAST(json_extract("value", '$.product_id')::DOUBLE AS VARCHAR) ELSE json_extract_string("value", '$.product_id') END AS product_id,
    CASE WHEN NOT is_object THEN NULL WHEN json_type("value", '$.quantity') = 'DOUBLE' THEN CAST(json_extract("value", '$.quantity')::DOUBLE AS VARCHAR) ELSE json_extract_string("value", '$.quantity') END AS quantity,
    CASE WHEN NOT is_object THEN NULL WHEN json_type("value", '$.price') = 'DOUBLE' THEN CAST(json_extract("value", '$.price')::DOUBLE AS VARCHAR) ELSE json_extract_string("value", '$.price') END AS price,
    CASE WHEN NOT is_object THEN NULL WHEN json_type("value", '$.status') = 'DOUBLE' THEN CAST(json_extract("value", '$.status')::DOUBLE AS VARCHAR) ELSE json_extract_string("value", '$.status') END AS status,
    CASE WHEN "value" IS NOT NULL AND NOT is_object THEN "value" END AS message,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S') ||
      CASE WHEN epoch_us(event_time) % 1000000 = 0 THEN ''
           ELSE '.' || rtrim(lpad((epoch_us(event_time) % 1000000)::VARCHAR, 6, '0'), '0') END AS processed_time
  FROM flagged
), numbers AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity_int,
    CASE WHEN regexp_full_match(trim(price, (SELECT string_agg(chr(c::INTEGER), '' ORDER BY c) FROM range(0, 33) t(c))),
                                '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
         THEN TRY_CAST(trim(price, (SELECT string_agg(chr(c::INTEGER), '' ORDER BY c) FROM range(0, 33) t(c))) AS DOUBLE) END
      AS price_double
  FROM parsed
), validated AS (
  SELECT *,
    list_filter([
      CASE WHEN order_id IS NULL THEN {'field': 'order_id', 'rule': 'required'} END,
      CASE WHEN order_id IS NOT NULL AND length(order_id) < 3 THEN {'field': 'order_id', 'rule': 'min_length'} END,
      CASE WHEN price IS NULL THEN {'field': 'price', 'rule': 'required'} END,
      CASE WHEN price IS NOT NULL AND (price_double IS NULL OR isnan(price_double) OR price_double < 0)
           THEN {'field': 'price', 'rule': 'min_value'} END
    ], lambda x: x IS NOT NULL) AS errors
  FROM numbers
)
SELECT topic, "partition", "offset", quantity, quantity_int, price, price_double FROM validated
