"""DataFrame operators: staging, facts, marts, reports, quality checks and writes."""
