"""Pipeline jobs for a park access study, from raw downloads to the published access table."""
