"""End-to-end migrations, settings resolution and ready-made jobs over a folder of lake tables."""
