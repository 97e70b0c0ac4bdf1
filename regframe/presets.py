"""Layouts of the electricity-licence registry, and the labels its workbook exports use.

The id fragments and labels below are the registry's own strings (misspellings such as
``Contarct`` and ``Porcess`` included); they must match the pages and exports exactly.
"""

from __future__ import annotations

from regframe.spec import KeyedGrid, PositionalGrid, RecordSpec

# Scalar span-id fragments of a licence detail page, in page order: licence, licensee,
# VAT (PP_) contact, two agents, plant, then capacity and dates.
SCALAR_FRAGMENTS_HEAD = (
    "LicenseTypeName", "lblLicensesNo_1", "lblLicensing_Age_1", "lblLicensing_Start_DT_1",
    "Licensing_Exp_DT_1",
    "LicenseeName", "RowID_EL_M_LicenseeType", "TaxID", "TaxID2", "Company_RegistDate",
    "Licensee_Address",
    "L_MobileNo", "L_TelNo", "L_FaxNo", "L_Website", "L_eMail", "L_Remark",
    "Licensee_Address_PowerPlant2", "PP_MobileNo", "PP_TelNo", "PP_FaxNo", "PP_eMail", "PP_Remark",
    "C1_Name", "C1_Position", "Licensee_Address_Contarct1", "C1_MobileNo", "C1_TelNo",
    "C1_FaxNo", "C1_eMail", "C1_Remark",
    "C2_Name", "C2_Position", "Licensee_Address_Contarct2", "C2_MobileNo", "C2_TelNo",
    "C2_FaxNo", "C2_eMail", "C2_Remark",
    "PowerPlantName", "Licensee_Address_PowerPlant", "GPS_N", "GPS_E",
    "P_MobileNo", "P_TelNo", "P_FaxNo", "P_eMail", "P_Remark",
)
# The eight fields of one licence application; a page shows applications 1 to 3 as
# ``fragment_i``.
APPLICATION_FRAGMENTS = (
    "RequestNo", "RequestDate", "MeetingNo", "MeetingDate", "ConstructDate", "LicenseAge",
    "MeetingDetail", "MeetingDetailSpecific",
)
APPLICATIONS = 3
SCALAR_FRAGMENTS_TAIL = (
    "SCODDate", "CODDate", "GenPower_MW", "GenPower_kVA", "PeakGen_KW", "RetailSupply_KWh",
)

FULL_SCALARS = (
    SCALAR_FRAGMENTS_HEAD
    + tuple(f"{f}_{i}" for i in range(1, APPLICATIONS + 1) for f in APPLICATION_FRAGMENTS)
    + SCALAR_FRAGMENTS_TAIL
)

# The 33 fragments of the compact production layout: application 1 only, plant phone and fax
# from the PP_ spans, and no remarks, agents or retail supply.
COMPACT_SCALARS = (
    "LicenseTypeName", "lblLicensesNo_1", "lblLicensing_Age_1", "lblLicensing_Start_DT_1",
    "Licensing_Exp_DT_1",
    "LicenseeName", "RowID_EL_M_LicenseeType", "TaxID", "TaxID2", "Company_RegistDate",
    "Licensee_Address",
    "L_MobileNo", "L_TelNo", "L_FaxNo", "L_Website", "L_eMail",
    "PowerPlantName", "Licensee_Address_PowerPlant", "PP_TelNo", "PP_FaxNo", "GPS_N", "GPS_E",
    "RequestNo_1", "RequestDate_1", "MeetingNo_1", "MeetingDate_1", "ConstructDate_1",
    "MeetingDetail_1",
    "GenPower_MW", "GenPower_kVA", "PeakGen_KW",
    "SCODDate", "CODDate",
)

# Production plans: (column, span-id fragment) and export label, in grid order.
PLANS = KeyedGrid(
    name="plans",
    table_fragment="RadGridPowerProductionPlan",
    fields=(
        ("objective", "lblPowerProductObjectiveName"),
        ("voltage_kv", "lblkV"),
        ("capacity_mw", "lblProductionCapacity_MW"),
        ("max_mw", "lblMaximumVolume_MW"),
        ("contract_no", "lblContactNo"),
        ("effective_date", "lblEffectiveDate"),
        ("term", "lblAge"),
        ("adder_requested", "lblRequestAdder"),
        ("scod", "lblSCOD"),
    ),
    keep_any=("objective",),
    label_prefix="แผนการผลิต",
    labels=(
        "วัตถุประสงค์", "ระดับแรงดัน_kV", "กำลังผลิต_MW", "ปริมาณสูงสุด_MW", "เลขที่สัญญา",
        "วันที่มีผลบังคับ", "อายุ", "ขอรับ_Adder", "SCOD",
    ),
)

# Production processes (the registry spells the grid id "Porcess").
PROCESSES = KeyedGrid(
    name="processes",
    table_fragment="RadGridPowerProductPorcess",
    fields=(
        ("unit_no", "lblNo"),
        ("technology", "lblPowerGenTypeName"),
        ("unit_name", "lblProductUnit"),
        ("production_type", "lblPowerProductionTypeName"),
        ("installed_mw", "lblInstalledCapacity_MW"),
        ("installed_kva", "lblInstalledCapacity_kVA"),
        ("main_fuel", "lblFuelsMainName"),
        ("main_fuel_detail", "lblMainFuelDescription"),
        ("extra_fuel", "lblFuelsAddName"),
        ("extra_fuel_detail", "lblAddFuelDescription"),
    ),
    keep_any=("technology", "main_fuel"),
    label_prefix="กระบวนการผลิต",
    labels=(
        "หน่วยที่", "ประเภทเทคโนโลยี", "ชื่อหน่วยผลิต", "ชนิดการผลิต", "กำลังผลิตติดตั้ง_MW",
        "กำลังผลิตติดตั้ง_kVA", "เชื้อเพลิงหลัก_ประเภท", "เชื้อเพลิงหลัก_รายละเอียด",
        "เชื้อเพลิงเสริม_ประเภท", "เชื้อเพลิงเสริม_รายละเอียด",
    ),
)

MACHINES = KeyedGrid(
    name="machines",
    table_fragment="RadGridMachine",
    fields=(
        ("production_unit", "lblPowerGenUnitName"),
        ("machine_name", "lblMachineName"),
        ("machine_type", "lblMachineType"),
        ("rated_capacity", "lblRateCapacity"),
        ("power_factor", "lblPowerFactor"),
        ("maker", "lblSourceOfMachine"),
        ("condition", "lblMachineStatusName"),
    ),
    keep_any=("machine_name", "machine_type"),
    label_prefix="เครื่องจักร",
    labels=(
        "หน่วยการผลิตที่", "รายการเครื่องจักร", "ประเภทเครื่องจักร", "ขนาดพิกัด_Rated_Capacity",
        "Power_Factor_Efficiency", "บริษัทและประเทศผู้ผลิต", "สภาพเครื่องจักร",
    ),
)

# Electricity users: the 4th rgMasterTable; values by cell index (cell 0 holds the row number).
USERS = PositionalGrid(
    name="users",
    table_index=3,
    fields=(
        ("contract", 1), ("user_name", 2), ("user_type", 3), ("voltage_kv", 4), ("max_mw", 5),
        ("max_kva", 6), ("annual_kwh", 7), ("tariff", 8), ("scod", 9),
    ),
    min_cells=5,
    keep_any=("contract", "user_name"),
    drop_continuation="contract",
    label_prefix="ผู้ใช้ไฟฟ้า",
    labels=(
        "ชื่อ_เลขที่สัญญา", "ชื่อคู่สัญญาผู้ใช้ไฟฟ้า", "ประเภทผู้ใช้ไฟฟ้า", "ระดับแรงดัน_kV",
        "ปริมาณสูงสุด_MW", "ปริมาณสูงสุด_kVA", "ปริมาณจำหน่ายไฟฟ้า_kWh_ปี", "อัตราค่าบริการไฟฟ้า",
        "SCOD",
    ),
)

# Operating costs: the 5th rgMasterTable.
COSTS = PositionalGrid(
    name="costs",
    table_index=4,
    fields=(("supplier", 1), ("voltage_kv", 2), ("avg_price_baht", 3)),
    min_cells=3,
    keep_any=("supplier",),
    label_prefix="ต้นทุน",
    labels=("รับซื้อไฟฟ้าจาก", "ที่แรงดัน_kV", "ราคารับซื้อไฟฟ้าเฉลี่ย_บาท_หน่วย"),
)

DISTRIBUTION = RecordSpec(
    name="distribution",
    scalars=FULL_SCALARS,
    keyed=(PLANS, PROCESSES, MACHINES),
    positional=(USERS, COSTS),
)
PRODUCTION = RecordSpec(name="production", scalars=FULL_SCALARS, keyed=(PLANS, PROCESSES, MACHINES))
PRODUCTION_COMPACT = RecordSpec(
    name="production_compact", scalars=COMPACT_SCALARS, keyed=(PLANS, PROCESSES, MACHINES)
)

# Listing grid and pager markup.
LISTING_GRID_ID = "ctl00_MasterContentPlaceHolder_RadGrid_ctl00"
LISTING_VIEW_ICON = "icon_view"
PAGER_PANEL_FRAGMENT = "RadGridPagingTemplate2_PagerPanel"
# The 12 documented listing columns, after the leading empty cell.
LISTING_COLUMNS = (
    "row_no", "licensee_name", "plant_name", "province", "regional_office", "licence_no",
    "issue_date", "main_fuel", "extra_fuel", "capacity_mw", "capacity_kva", "cod_date",
)
LISTING_NUMERIC = ("capacity_mw", "capacity_kva")
LISTING_CELLS = 13

# Listing positions per page.
PAGE_SIZE = 15

# Export workbook labels: child family prefixes of ``{prefix}_{i}_{label}`` columns.
FAMILY_PREFIXES = {
    "plans": "แผนการผลิต",
    "processes": "กระบวนการผลิต",
    "machines": "เครื่องจักร",
    "users": "ผู้ใช้ไฟฟ้า",
    "costs": "ต้นทุน",
}
RECORD_NUMBER_LABEL = "_record_number"
LICENCE_TYPE_LABEL = "ประเภทใบอนุญาต"
LICENCE_NO_LABEL = "เลขทะเบียนใบอนุญาต"
LICENSEE_NAME_LABEL = "ชื่อผู้รับใบอนุญาต"

# Export labels of the scalar fields that have one; the others keep their fragment.
SCALAR_LABELS = {
    "LicenseTypeName": LICENCE_TYPE_LABEL,
    "lblLicensesNo_1": LICENCE_NO_LABEL,
    "lblLicensing_Age_1": "อายุใบอนุญาต_ปี",
    "lblLicensing_Start_DT_1": "วันที่ออกใบอนุญาต",
    "Licensing_Exp_DT_1": "วันที่สิ้นสุดใบอนุญาต",
    "LicenseeName": LICENSEE_NAME_LABEL,
    "RowID_EL_M_LicenseeType": "สถานภาพทางกฎหมาย",
    "TaxID": "เลขทะเบียนนิติบุคคล",
    "Licensee_Address": "ที่อยู่ผู้รับใบอนุญาต",
    "L_TelNo": "โทรศัพท์",
    "PowerPlantName": "ชื่อสถานประกอบกิจการ",
    "Licensee_Address_PowerPlant": "ที่ตั้งสถานประกอบกิจการ",
    "GenPower_MW": "กำลังผลิต_MW",
    "GenPower_kVA": "กำลังผลิต_kVA",
    "PeakGen_KW": "กำลังผลิตสูงสุด_kW",
    "SCODDate": "SCOD",
    "CODDate": "COD",
}

# Sheet names of published workbooks.
SHEET_PRODUCTION = "Production Licenses"
SHEET_DISTRIBUTION = "Distribution Licenses"
SHEET_USERS = "Electricity Users"
SHEET_MACHINES = "Machines"

# Rooftop-solar feed: (output column, JSON key), in output order after the ordinal ``no``.
ROOFTOP_COLUMNS = (
    ("licensee_name", "LicenseeName"),
    ("plant_name", "PowerPlantName"),
    ("province", "Prov_P"),
    ("district", "District_P"),
    ("subdistrict", "SDistrict_P"),
    ("region", "RBS_P"),
    ("building_type", "BuildingType"),
    ("kwp", "kW"),
    ("sell_to", "SellTo"),
    ("voltage", "sellV"),
    ("contract_date", "ContractDate"),
    ("cod", "COD"),
    ("has_factory_licence", "FacDate"),
    ("has_ec_licence", "ECDate"),
    ("has_au_licence", "AUDate"),
    ("request_date", "txtReqDate"),
    ("doc_date", "txtDocDate"),
    ("last_update", "txtUpdateDate"),
)
ROOFTOP_FLAGS = ("FacDate", "ECDate", "AUDate")
# Published column labels of the rooftop table, in output order.
ROOFTOP_LABELS = {
    "no": "No",
    "licensee_name": "ชื่อผู้ประกอบกิจการ (Licensee Name)",
    "plant_name": "ชื่อสถานประกอบกิจการ (Power Plant Name)",
    "province": "จังหวัด (Province)",
    "district": "อำเภอ (District)",
    "subdistrict": "ตำบล (Sub-district)",
    "region": "เขต (Region)",
    "building_type": "ประเภทอาคาร (Building Type)",
    "kwp": "kWp",
    "sell_to": "จำหน่ายเข้าระบบของ (Sell To)",
    "voltage": "ระดับแรงดันไฟฟ้า (Voltage)",
    "contract_date": "วันที่ลงนามสัญญา (Contract Date)",
    "cod": "COD",
    "has_factory_licence": "รง.4 (Factory License)",
    "has_ec_licence": "พค.2 (EC License)",
    "has_au_licence": "อ.1 (AU License)",
    "request_date": "ยื่นแบบแจ้งฯ เมื่อ (Request Date)",
    "doc_date": "วันที่ออกหนังสือรับแจ้ง (Doc Date)",
    "last_update": "ปรับปรุงล่าสุด เมื่อ (Last Update)",
}
SHEET_ROOFTOP = "Rooftop PV"
SHEET_MERGED = "Merged Batches"
# The mark a published table shows for a present licence flag.
FLAG_MARK = "✓"
