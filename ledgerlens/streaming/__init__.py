"""Jobs that follow the bank's tables as rows arrive."""
