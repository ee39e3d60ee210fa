SELECT row_key, owner AS user_id, coalesce(h.event_type, '') AS event_type, coalesce(h.product_id, '') AS product_id,
    coalesce(CAST(amount AS VARCHAR), '0.0') AS revenue
FROM (SELECT *, if(isfinite(revenue), revenue, NULL) AS amount FROM {{keyed_history}}) AS h
ANTI JOIN store_cells USING (row_key)
QUALIFY row_number() OVER (
    PARTITION BY row_key
    ORDER BY event_timestamp DESC, h.event_type DESC NULLS LAST, h.product_id DESC NULLS LAST, amount DESC NULLS LAST
) = 1
