"""Loading, reshaping and analysing the nested marketing profiles."""
