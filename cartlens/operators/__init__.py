"""DataFrame -> DataFrame operators: window features, scoring, reports and audits."""
