"""Default parameters shared by the built-in queries."""

from datetime import timedelta
from fractions import Fraction

from farfield.parameters import Support

# Coordinates usually have two decimal places; using three avoids pairs falling exactly on the distance threshold.
DISTANCE = 5.005
MAX_NEIGHBORS = 10
TOP_K = 20
CANDIDATE_DISTANCES = (2.505, 5.005, 10.005, 20.005)

NUM_CENTERS = 20
NUM_FINE_CENTERS = 50
NUM_BUCKETS = 64

SUPPORT = Support(phi=0.02, epsilon=0.01, delta=0.0001)
LOW_PHI = 0.005
LOW_EPSILON = 0.001
SAMPLE_SIZE = 1_000
BLOCK_SIZE = 1_000
PREFIX_SHARE = Fraction(4, 5)

LATENESS = timedelta(hours=1)
HOLD_OUT_EVERY = 5
