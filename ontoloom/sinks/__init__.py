"""Writers for the file formats that the jobs produce."""
