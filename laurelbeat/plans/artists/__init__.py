"""Artist analytics beyond the lead credit: guest artists, collaboration networks and name variants."""
