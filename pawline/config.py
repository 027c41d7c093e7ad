"""Fixed values of the classification method.

These must stay as they are for results to match the project's published
method: the feature width of the network's penultimate layer, the suffix
lengths the label rule strips, the split seed and share, and the grid of
training parameters.
"""

# Width of one feature vector (the image network's penultimate layer).
WIDTH = 4096

# Characters the label rule strips after removing digits: '.jpg.json' for
# vector files, '.jpg' for photo paths.
FILE_SUFFIX_LEN = 9
PHOTO_SUFFIX_LEN = 4

# Reserved label of the "rest" side of a one-against-all task.
REST_LABEL = "All"

# Hash split: seed, and the share (in percent) of rows sent to training.
SPLIT_SEED = 42
TRAIN_PERCENT = 80
VALIDATION_PERCENT = 10

# Parameter grid: iteration counts, step sizes, regularisation strengths.
# Grid points are numbered from 1 with the last list varying fastest.
NUM_ITERS = (10, 50, 100, 300)
STEP_SIZES = (1.0,)
REG_PARAMS = (0.01,)

# Stopping tolerance of the optimiser.
CONVERGENCE_TOL = 0.001

# Network input normalisation: per-channel means in blue, green, red order.
CHANNEL_MEANS_BGR = (103.939, 116.779, 123.68)
IMAGE_SIZE = 224
