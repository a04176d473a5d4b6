"""Reports over the warehouse: replay, player statistics, money, traffic and networks."""
