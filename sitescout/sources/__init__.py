"""Source conformers: header resolution and typed canonical tables."""
