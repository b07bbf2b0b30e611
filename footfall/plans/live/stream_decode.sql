SELECT * FROM decode_events
