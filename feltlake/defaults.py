"""Default job parameters."""

# Names of the lakes created by the poker client.
CASH_LAKE = "Tables"
TOURNAMENT_LAKE = "Tournaments"

# Number of documents a scheduled run shreds per lake.
BATCH_SIZE = 500

# Poker table number expected by the file checks.
EXPECTED_TABLE_NUMBER = "9000000001"
