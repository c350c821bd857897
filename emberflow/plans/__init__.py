"""Jobs composed from sources, functions and operators: staging, star schema, marts, reports."""
