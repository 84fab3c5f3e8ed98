"""Travel companion queries: shared tickets, families and parties."""
