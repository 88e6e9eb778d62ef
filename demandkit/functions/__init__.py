"""Column helpers and the small numerical kernels used inside grouped fits."""
