"""Reading the landed tables and the message topics; writing topics."""
