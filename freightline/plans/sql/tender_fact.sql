SELECT load_id, carrier_id, service, event_type, event_ts, is_offer, total_count, accept_count,
       ship_date, week_start, year, week, weekly_award
FROM ({resolved_tender_rows})
