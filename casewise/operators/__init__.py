"""DataFrame -> DataFrame steps: log and ticket cleaning, reports, audits and routing."""
