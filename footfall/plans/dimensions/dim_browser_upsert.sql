SELECT browser_id, browser_name FROM stored_browsers
UNION
SELECT browser_id, browser_name FROM enrich_events ANTI JOIN stored_browsers USING (browser_id)
