SELECT "column", value, idx, n FROM vocabulary
