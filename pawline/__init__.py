"""pawline: image-vector classification as Spark DataFrame jobs.

The package turns photos or stored feature vectors into labelled examples,
splits them reproducibly, trains linear hinge-loss classifiers for every pair
of classes and for every class against the rest over a parameter grid, and
reports the best model of each task.  All row-level work runs on Spark; the
driver only holds per-class counts and model weights.
"""

__version__ = "0.1.0"
