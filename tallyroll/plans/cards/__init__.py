"""Cards: credit risk, repayments and the lifecycle from creation to closure."""
