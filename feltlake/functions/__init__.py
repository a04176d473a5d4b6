"""Column expressions: text keys, typed values, time, file decoding and XML."""
