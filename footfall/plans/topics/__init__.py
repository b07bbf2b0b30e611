"""Jobs that produce to, relay and monitor the topic, and their SQL queries."""
