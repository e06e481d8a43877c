"""Multi-step jobs: the gated batch build, dashboard refresh, remodelled publications
and the runnable jobs over a folder of input tables."""
