"""NumPy kernels for inputs of bounded size: one batch, one tile, one sample or one model.

Points are passed as arrays with one row per axis, so that each axis is contiguous. Centers have
one row per cluster, as in a model.
"""
