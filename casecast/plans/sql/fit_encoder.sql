SELECT field, label, code, frequency FROM vocabulary
