"""Jobs that publish, update and validate the transaction ledger."""
