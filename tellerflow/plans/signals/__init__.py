"""Point-in-time fraud signals based on event sequences. Each uses only the history preceding a transaction."""
