"""Groups of tables that must be updated in a fixed order to be restart-safe."""
