"""Jobs for each stage of the event-to-fact pipeline and their reference SQL."""
