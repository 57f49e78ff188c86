SELECT carrier_id, service, lane, detail_lane, week_start,
       sum(total_cost) AS total_cost, sum(line_haul) AS line_haul, sum(fuel) AS fuel,
       sum(accessorial) AS accessorial, sum(auction) AS auction, sum(carrier_mix) AS carrier_mix,
       sum(unsourced) AS unsourced
FROM ({resolved_tender_rows})
WHERE event_type = 'TENDFRST' AND lane IS NOT NULL AND week_start IS NOT NULL
GROUP BY ALL
