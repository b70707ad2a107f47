"""Default season, event and selection for the named queries."""

SEASON = 2023
EVENT_NAME = "port avelune"

# Default dashboard selection: one circuit's races, for favourite drivers and a car number range.
CIRCUIT = "Port Avelune"
FAVOURITE_DRIVERS = ("QX1",)
CAR_NUMBERS = (1, 40)
