"""Readers and writers: the tables of a data folder, landed JSON Lines, the
paged REST source, and the published star schema."""
