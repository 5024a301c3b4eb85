"""The mart kept current while raw rows arrive as a stream."""
