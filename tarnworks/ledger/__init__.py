"""Job ledger storage, status updates, alerts and audits."""
