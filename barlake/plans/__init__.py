"""Jobs over a folder of tables: one function per published table or stage."""
