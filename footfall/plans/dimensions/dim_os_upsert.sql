SELECT os_id, os_name FROM stored_systems
UNION
SELECT os_id, os_name FROM enrich_events ANTI JOIN stored_systems USING (os_id)
