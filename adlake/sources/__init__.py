"""Readers: table folders, the landing listing and its lines, the credential sheet, recorded API pages, the catalog."""
