"""Plans: the clean layer, dimensions, facts, reports and the batch build."""
