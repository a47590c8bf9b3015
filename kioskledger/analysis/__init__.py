"""Pre- and post-payment analyses of the ledger, the log and the registry."""
