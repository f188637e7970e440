"""DataFrame -> DataFrame operators: cleaning, metrics, checks, day status, inventories, feeds."""
