SELECT load_id, carrier_id, event_ts, ship_date, service AS original_service,
       CASE WHEN ship_date >= DATE '2018-05-28' AND service = 'TLX' THEN 'TL'
            WHEN ship_date >= DATE '2018-05-28' AND service = 'TLZ' THEN 'TLDA'
            WHEN ship_date >= DATE '2018-05-28' AND service = 'DSX' THEN 'DSD'
            WHEN ship_date >= DATE '2018-05-28' AND service = 'IMX' THEN 'IMDL'
            ELSE service END AS service
FROM tender_events
