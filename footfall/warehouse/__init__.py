"""The warehouse star schema and the code that loads, validates, archives and publishes it."""
