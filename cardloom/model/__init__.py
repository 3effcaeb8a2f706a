"""The card model: scope rules, staging tables, warehouse tables and semantic views."""
