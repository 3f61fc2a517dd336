"""Query plans: reports, integrity checks, loaders, approximate and learned jobs."""
