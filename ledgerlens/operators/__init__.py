"""DataFrame → DataFrame building blocks of the ledger, profile and report jobs."""
