SELECT * FROM {{shared/accepted_entries}} WHERE appId = 'com.example.quillmoth'
