"""DataFrame -> DataFrame operators: decoding and validation of feed
messages, event-time windows, careers, the player catalogue, reports,
trends, match state and watermark replay analytics.  Each works on batch
DataFrames; the decoding, validation and window operators also work on
streaming DataFrames."""
